"""The final results of :mod:`foldwise.queries.streams` in DuckDB SQL."""

from foldwise.queries.evaluation_sql import BATCH_SCORE, EPOCH_SCORES_CTES
from foldwise.queries.profiling_sql import LEVEL_COUNTS_CTES
from foldwise.queries.shared_sql import IS_VALID_PROBA, tuning
from foldwise.queries.storage_sql import LATEST_SAVES_CTE

STREAM_SCORE_OBJECTS = BATCH_SCORE

STREAM_EPOCH_MONITOR = f"""
WITH {EPOCH_SCORES_CTES}
SELECT run_id, epoch, n_rows, last_logged_at, balanced_accuracy,
    max(balanced_accuracy) OVER (PARTITION BY run_id ORDER BY epoch) AS best_so_far
FROM epoch_scores
JOIN (SELECT run_id, epoch, max(logged_at) AS last_logged_at FROM validated GROUP BY ALL) USING (run_id, epoch)"""

STREAM_RUNNING_LEADERBOARD = f"""
WITH {LATEST_SAVES_CTE},
scored AS (SELECT * FROM latest JOIN sky_train USING (id) WHERE split = 'oof' AND {IS_VALID_PROBA}),
{tuning("scored")}
SELECT member, save_id, n_rows, raw_ba, tuned_ba, (row_number() OVER (ORDER BY tuned_ba DESC, member))::INT AS place
FROM tuned JOIN (SELECT DISTINCT member, save_id FROM scored) USING (member)"""

STREAM_DRIFT_MONITOR = f"""
WITH {LEVEL_COUNTS_CTES}
SELECT feature, level, n_train, n_test AS n_seen, n_train / nullif(all_train, 0) AS train_share,
    n_test / nullif(all_test, 0) AS seen_share, n_train = 0 AS is_new
FROM level_counts"""
