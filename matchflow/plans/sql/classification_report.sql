WITH classes AS (
    SELECT model_name, report_line, count(*) FILTER (outcome = label) AS support,
           count(*) FILTER (outcome = prediction) AS hits,
           hits / greatest(count(*) FILTER (prediction = label), 1) AS precision_score,
           hits / greatest(support, 1) AS recall_score,
           if(hits = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score))
               AS f1_score
    FROM {{_ledger}}
    JOIN (VALUES (0, 'draw'), (1, 'away'), (2, 'home')) lines(label, report_line)
      ON label IN (outcome, prediction)
    GROUP BY model_name, report_line
), lines AS (
    SELECT model_name, report_line, COLUMNS('_score'), support FROM classes
    UNION ALL
    SELECT model_name, 'macro', avg(COLUMNS('_score')), sum(support)
    FROM classes
    GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted', sum(COLUMNS('_score') * support) / sum(support), sum(support)
    FROM classes
    GROUP BY model_name
)
SELECT model_name, report_line,
       round_even(round(1000 * COLUMNS('.*_score'), 10), 0) / 1000 AS '\0',
       support::BIGINT AS support, accuracy
FROM lines JOIN (
    SELECT model_name, round_even(1000 * sum(hits) / sum(support), 0) / 1000 AS accuracy
    FROM classes
    GROUP BY model_name
) USING (model_name)
