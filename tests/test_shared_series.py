import datetime as dt

import pandas as pd

from quantweave.functions.shared import with_shared_series


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_series_is_sent_once_to_a_group_of_portfolios(spark):
    members = spark.range(600).selectExpr("id portfolio_id", "explode(array('A', 'B', 'gone')) ticker")
    series = spark.createDataFrame([("A", [1.0]), ("B", [2.0]), ("C", [3.0])], "ticker string, rets array<double>")

    def work(own: pd.DataFrame, known: dict) -> pd.DataFrame:
        return pd.DataFrame({"portfolios": [own["portfolio_id"].nunique()], "series": [",".join(sorted(known))]})

    found = with_shared_series(members, series, work, "portfolios long, series string").toPandas()
    assert found["portfolios"].sum() == 600 and set(found["series"]) == {"A,B"}
    assert len(found) < 200
