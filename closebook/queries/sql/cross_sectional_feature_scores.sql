SELECT snapshot_date, instrument_id, feature_name, feature_value,
    percent_rank() OVER (peers ORDER BY round(feature_value, 9)) AS rank_share,
    CASE WHEN count(DISTINCT round(feature_value, 9)) OVER peers > 1
         THEN (feature_value - avg(feature_value) OVER peers) / stddev_samp(feature_value) OVER peers END AS z_score
FROM member_features UNPIVOT (feature_value FOR feature_name IN (ret_20d, vol_20d, adv_20d))
WINDOW peers AS (PARTITION BY snapshot_date, feature_name)
