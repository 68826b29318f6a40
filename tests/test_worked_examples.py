"""Check query schemas and rows against hand-computed results, independently of the reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.result_shapes import assert_result_schema
from tests.worked_examples import EXAMPLES, Example


def check(spark, example: Example, folder: Path, like: str) -> None:
    for template_path in Path(like).glob("*.parquet"):
        header, *input_rows = example.tables.get(template_path.stem, [""])
        records = [dict(zip(header.split(), row, strict=True)) for row in input_rows]
        schema = pa.schema(
            field.with_nullable(True) for field in pq.read_schema(template_path)
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / template_path.name
        )
    result = example.query(spark, str(folder)).filter(example.where)
    assert_result_schema(example.query.__name__, result, actual := result.toArrow())
    assert Counter(repr(tuple(row.values())) for row in actual.to_pylist()) == Counter(
        map(repr, example.rows)
    )


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, tmp_path_factory):
    """Run the selected examples concurrently, since such small jobs leave most cores idle."""
    selected = [
        test.callspec.params["number"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        n: pool.submit(
            check, spark, EXAMPLES[n], tmp_path_factory.mktemp("example"), sample_dir
        )
        for n in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[example.query.__name__ for example in EXAMPLES]
)
def test_query_matches_expected_result(checks, number):
    checks[number].result()
