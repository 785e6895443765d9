import pandas as pd
import pytest

from riskframe.plans import profiles as PR
from tests.oracle import check_query


@pytest.mark.parametrize("name,fn,sql,keys", [
    ("column_profile", PR.column_profile, PR.COLUMN_PROFILE_SQL, ["table", "column"]),
    ("describe", PR.describe_columns, PR.DESCRIBE_COLUMNS_SQL, ["column"]),
], ids=["column_profile", "describe"])
def test_matches_sql(spark, root_odd, name, fn, sql, keys):
    check_query(spark, root_odd, fn, sql, keys)
