"""Tests comparing queries with their SQL equivalents on sample and boundary-case data."""

from math import inf, nan
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlog.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.decontamination: queries_sql.BENCHMARK_HITS,
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
    queries.neighbour_search: queries_sql.NEAREST_NEIGHBOURS,
    queries.line_dedup: queries_sql.KEPT_LINES,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
}
ID_COLUMNS = {
    "documents": "doc_id",
    "benchmark": "item_id",
    "embeddings": "vec_id",
    "pages": "page_id",
}


@pytest.fixture(scope="module")
def borderline(tmp_path_factory) -> str:
    """Write synthetic tables with ties, edge cases and rows on both sides of every threshold."""
    rng = Random(0)
    words = generate_text(rng, 200).split()
    benchmark_words = generate_text(rng, 30).split()
    # Texts of 20, 18 and 16 shingles have successive Jaccard similarities of 90% and 89%.
    # The shifted texts form one connected component only transitively.
    texts = [" ".join(words[:size]) for size in (22, 20, 18)]
    texts += [" ".join(words[start : start + 100]) for start in range(40, 100, 5)]
    texts += [
        f"so: {', '.join(benchmark_words[3 : 3 + size]).upper()}!"
        for size in (9, 10, 11)
    ]
    for line, doc_count in (("é" * 39, 5), ("é" * 39 + "a", 5), ("b" * 40, 4)):
        texts += [
            f"{line}\nown {n}\n\t{line.replace('a', 'A')} \r" for n in range(doc_count)
        ]
    texts += EDGE_CASE_TEXTS * 2
    vectors = [[rng.randrange(3) for _ in range(3)] for _ in range(300)]
    vectors += [None, [], [1, None, 1], [1, nan, 1], [1, inf, 1]]
    tables = {
        "documents": {"text": texts},
        "benchmark": {
            "text": [*EDGE_CASE_TEXTS, " ".join(benchmark_words), "own 1", "OWN", "own"]
        },
        "embeddings": {"embedding": pa.array(vectors, pa.list_(pa.float32()))},
        "pages": {"url": ["http://example.com/"] * len(texts), "html": texts},
    }
    data_dir = tmp_path_factory.mktemp("borderline")
    for name, columns in tables.items():
        table = pa.table(columns)
        table_with_ids = table.append_column(
            ID_COLUMNS[name], pa.array(range(len(table)))
        )
        pq.write_table(table_with_ids, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample", "borderline"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert assert_matches_sql(
        query(spark, data_dir), REFERENCE_SQL[query], data_dir, tables=ID_COLUMNS
    )
