"""Reference SQL for the training features used by the ``models`` queries."""

from scoremill.queries.layers_sql import FACT_ATTEMPT_SQL

LEARNER_STRENGTHS_SQL = f"""
SELECT user_id, domain, count(*) AS attempts, (count(*) FILTER (is_correct) + 1) / (count(*) + 2) AS strength
FROM ({FACT_ATTEMPT_SQL}) WHERE domain IS NOT NULL AND is_correct IS NOT NULL GROUP BY ALL
"""
