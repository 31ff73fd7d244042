"""Analyses written as Spark SQL over a named temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame

SALARY_VIEW = "salary_data"

# The :k best-paid job titles of at least :min_count answers whose mean salary is above
# that of all answers. The rows are grouped once: the overall mean comes from the titles'
# sums, so the view is read a single time.
BEST_PAID_TITLES = """
WITH titles AS (
    SELECT job_title, COUNT(*) AS answers, SUM(salary_in_usd) AS dollars, COUNT(salary_in_usd) AS salaries
    FROM salary_data
    GROUP BY job_title
)
SELECT job_title, ROUND(try_divide(dollars, salaries), 2) AS avg_salary, answers AS job_count
FROM titles
WHERE answers >= :min_count
  AND try_divide(dollars, salaries) > (SELECT try_divide(SUM(dollars), SUM(salaries)) FROM titles WHERE answers > 0)
ORDER BY avg_salary DESC, job_title NULLS FIRST
LIMIT :k
"""


def high_paying_titles_sql(df: DataFrame, min_count: int = 5, k: int = 20) -> DataFrame:
    """Register ``df`` as ``salary_data`` (replacing any such view) and run the SQL form."""
    df.createOrReplaceTempView(SALARY_VIEW)
    return df.sparkSession.sql(BEST_PAID_TITLES, args={"min_count": min_count, "k": k})
