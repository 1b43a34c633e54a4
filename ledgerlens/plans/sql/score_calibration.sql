-- Mean score and churn rate per model and tenth of the score range.
-- uses: valid_scores
SELECT model_name, least(floor(churn_risk_score * 10) + 1, 10)::INTEGER AS score_band, count(*) AS row_count,
       avg(churn_risk_score) AS mean_score, avg(churn_label) AS churn_rate
FROM valid_scores
WHERE churn_label IN (0, 1)
GROUP BY ALL
