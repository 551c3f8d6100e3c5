"""Aligned tokens against walking both token lists, on small texts made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

from escalade.llm import token_alignment
from escalade.llm.queries import byte_bpe, piece_bpe
from escalade.llm.token_alignment import PairEncoder, align_tokenizers

PARTS = ["a", "B", " ", " ", "  ", "\n", "\t", "\u00e9", "7", "'s", "\x1c", "\u4e2d", "<|endoftext|>", "\r\n", "hello", " world", "the ", "\x00", "<s>", "\U0001f600", "xyz" * 9]


def groups(encoder, text):
    """Ids of both tokenizers between the places where tokens of both end; None without tokens."""
    if not text:
        return None
    whole = " " + text
    a = encoder.a.tokenizer.encode(whole, add_special_tokens=False)
    a_ends = [0]
    for i in a.ids:
        a_ends.append(a_ends[-1] + len(encoder.a.tokenizer.id_to_token(i)))  # one character for each byte
    b = encoder.b.model.encode(text)
    if b"".join(encoder.b.bytes_of[i] for i in b) != whole.encode():
        return None
    b_ends = [0]
    for i in b:
        b_ends.append(b_ends[-1] + len(encoder.b.bytes_of[i]))
    cuts = sorted(set(a_ends) & set(b_ends))
    return [([i for i, e in zip(a.ids, a_ends[1:]) if low < e <= high], [i for i, e in zip(b, b_ends[1:]) if low < e <= high])
            for low, high in zip(cuts[:-1], cuts[1:])]


def test_alignment_equals_plain_counting(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(300)] + [None, "", " ", "has \u2581 inside", "the the the the the", "\n\n x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    docs = docs.union(docs.where("doc_id = 7"))
    found = align_tokenizers(docs, byte_bpe(), piece_bpe())

    encoder = PairEncoder(byte_bpe(), piece_bpe())
    by_doc = {i: groups(encoder, t) for i, t in enumerate(texts)}
    links = {i: Counter((x, y) for a, b in g or () for x in a for y in b) for i, g in by_doc.items()}
    documents, times = Counter(), Counter()
    for i in [*by_doc, 7]:
        documents.update(links[i].keys())
        times.update(links[i])
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    assert {(r.a, r.b): (r.documents, r.links, r.is_best) for r in found.pairs.collect()} == {
        p: (n, times[p], n == best[p[0]]) for p, n in documents.items()}

    rows = found.documents.collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        g, mine = by_doc[r.doc_id], links[r.doc_id]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g or ())
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g or ()), sum(len(b) for _, b in g or ()), len(g or ()))
        assert r.n_links == mine.total() and r.count_sum == sum(n * documents[p] for p, n in mine.items())
        assert r.n_best == sum(n for p, n in mine.items() if documents[p] == best[p[0]])
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if g else "")


def test_words_are_forgotten_without_changing_results():
    rng = random.Random(3)
    small, large = (PairEncoder(byte_bpe(), piece_bpe(), keep) for keep in (20, 10_000))
    for _ in range(60):
        texts = ["".join(rng.choices(PARTS, k=12)) for _ in range(5)]
        (c1, d1, *e1), (c2, d2, *e2) = small.groups(texts), large.groups(texts)
        assert (c1 == c2).all() and d1 == d2
        assert all((x == y).all() for x, y in zip(token_alignment.summed(*e1), token_alignment.summed(*e2)))


def test_no_documents(spark):
    found = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), byte_bpe(), piece_bpe())
    assert found.documents.count() == found.pairs.count() == 0
