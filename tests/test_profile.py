"""The ratings report in tasks of bounded size."""

import datetime as dt

from rankfold.operators import profile
from rankfold.sources.checked import RATINGS_SCHEMA


def test_report_has_more_tasks_for_more_ratings(spark, monkeypatch):
    rows = [(n, None if n % 7 == 0 else f"u{n % 5}", "m", float(n % 3), "explicit", dt.datetime(2024, 1 + n % 2, 5))
            for n in range(100)]
    ratings = spark.createDataFrame(rows + rows[:10], RATINGS_SCHEMA)
    monkeypatch.setattr(profile, "RATINGS_PER_TASK", 5)
    report = profile.ratings_report(ratings)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and ", 22), REPARTITION_BY_NUM" in plan
    assert "Expand" not in plan  # the groupings are formed where a user's rows are
    total = report.where("not by_type and not by_month and not by_score").first()
    assert (total["n_ratings"], total["n_users"]) == (100, 5)
    assert report.where("by_month and by_score and not by_type").count() == 6
