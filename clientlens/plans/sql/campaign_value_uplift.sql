SELECT campaign_id, count(gain) AS pair_count, coalesce(sum(clients * gain), 0) AS uplift
FROM (SELECT DISTINCT campaign_id FROM campaign_transition)
LEFT JOIN campaign_gains USING (campaign_id)
GROUP BY campaign_id
