"""Report queries against their result SQL, on regular and odd data."""

import os

import pytest

from plushlake.plans import reports

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(reports)
    if n.endswith("_SQL") and n.isupper() and not n.startswith("_")
)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_result_sql(spark, name, folder):
    from tests.compare import assert_same_rows

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(reports, name)(spark, root), root, getattr(reports, name.upper() + "_SQL"))
