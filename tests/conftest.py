import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from escalade.session import local_session

    ckpt = tempfile.mkdtemp(prefix="escalade-test-")
    return local_session(4, extra={"spark.checkpoint.dir": ckpt, "spark.sql.shuffle.partitions": "4"})


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir, sql):
    import duckdb

    con = duckdb.connect()
    for t in ["agents", "customers", "tickets", "ticket_events", "scoring_requests", "lexicon", "score_models",
              "tree_nodes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def same_rows(a, b, digits=6):
    def norm(r):
        return tuple(round(x, digits) if isinstance(x, float) else x for x in r)
    key = lambda r: tuple(str(x) for x in r)
    return sorted(map(norm, a), key=key) == sorted(map(norm, b), key=key)
