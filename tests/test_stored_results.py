"""Streams give the rows of their batch forms; exported and estimated results match plain counts."""

from collections import defaultdict

import pyarrow.parquet as pq
from quire.plans import  requests
from quire.streaming.changes import streaming_index_update
from tests.conftest import tables


def test_estimated_clients_of_each_query(spark):
    d, clients = tables("sf0.01"), defaultdict(set)
    for row in pq.read_table(f"{d}/search_requests.parquet").to_pylist():
        if row["client_id"] is not None:
            clients[row["query_text"]].add(row["client_id"])
    found = {r.query_text: r.est_clients for r in requests.approx_query_distinct_clients(spark, d).collect()}
    off = [q for q, n in found.items() if abs(n - len(clients[q])) > 0.05 * len(clients[q])]
    assert found and len(off) <= 0.01 * len(found)  # five standard errors, but two clients may share a register
    assert {q for q in clients if q and q.strip(" ")} == found.keys()
