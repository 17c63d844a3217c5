"""Reference SQL (DuckDB dialect) for the score-quality metrics over the shadow comparison (see :mod:`metrics`)."""

from __future__ import annotations

from retry_analytics.operators.compare_sql import COMPARISON_SELECT, comparison_cte

SCORED = "scored AS (SELECT invoice_id, suggested_max_prob AS p, CAST(recovered AS DOUBLE) AS y FROM c WHERE suggested_max_prob IS NOT NULL)"
BINS = f"""{SCORED},
cal_edges AS (SELECT list_sort(list_distinct(quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM scored),
binned AS (SELECT s.*, CAST(len(list_filter(cal_edges.e[2:len(cal_edges.e) - 1], lambda x: x <= s.p)) AS INTEGER) AS bin FROM scored s, cal_edges),
gaps AS (SELECT bin, count(*) AS count, avg(p) AS mean_predicted, avg(y) AS actual_rate FROM binned GROUP BY bin)"""
COUNTS = f"""{SCORED},
per AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY p),
run AS (SELECT *, sum(pos) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
  sum(neg) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp FROM per)"""


def over_scores(ctes: str, select: str) -> str:
    return f"WITH {comparison_cte()}, c AS ({COMPARISON_SELECT}), {ctes} {select}"


BRIER_SCORE_SQL = over_scores(SCORED, "SELECT CAST(count(*) AS BIGINT) AS n, avg((p - y) * (p - y)) AS brier FROM scored")

CALIBRATION_ERROR_SQL = over_scores(
    BINS,
    """SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_bins,
  sum(abs(mean_predicted - actual_rate) * count) / sum(count) AS ece, max(abs(mean_predicted - actual_rate)) AS mce
FROM gaps""",
)

RELIABILITY_TABLE_SQL = over_scores(
    BINS,
    """SELECT CAST(r.bin AS INTEGER) AS bin, CAST(coalesce(g.count, 0) AS BIGINT) AS count, g.mean_predicted, g.actual_rate
FROM (SELECT unnest(range(10)) AS bin) r LEFT JOIN gaps g ON r.bin = g.bin""",
)

ROC_AUC_SQL = over_scores(
    COUNTS,
    """SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM run""",
)

AVERAGE_PRECISION_SQL = over_scores(
    COUNTS,
    """SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap
FROM run""",
)

PR_CURVE_SQL = over_scores(
    COUNTS,
    """SELECT p AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
  CASE WHEN (SELECT sum(pos) FROM per) > 0 THEN tp / (SELECT sum(pos) FROM per) END AS recall
FROM run""",
)

CUMULATIVE_GAINS_SQL = over_scores(
    SCORED,
    """SELECT CAST(row_number() OVER w AS BIGINT) AS rank, invoice_id,
  100.0 * row_number() OVER w / (SELECT count(*) FROM scored) AS pct_invoices,
  100.0 * sum(y) OVER w / (SELECT sum(y) FROM scored) AS pct_recoveries
FROM scored WHERE (SELECT sum(y) FROM scored) > 0
WINDOW w AS (ORDER BY p DESC, invoice_id ASC ROWS UNBOUNDED PRECEDING)""",
)
