WITH counts AS (
    SELECT compared, feature, bin, count(*) FILTER (dataset = compared) AS found,
        count(*) FILTER (dataset = 'training') AS trained
    FROM (SELECT *, unnest(['testing', 'inference']) AS compared FROM ${binned_features})
    WHERE dataset IN (compared, 'training')
    GROUP BY ALL
), shares AS (
    SELECT *, (found + 0.5) / sum(found + 0.5) OVER whole AS found_share,
        (trained + 0.5) / sum(trained + 0.5) OVER whole AS trained_share
    FROM counts
    WINDOW whole AS (PARTITION BY compared, feature)
    QUALIFY sum(found) OVER whole > 0 AND sum(trained) OVER whole > 0
)
SELECT compared AS dataset, feature, CAST(count(*) AS INTEGER) AS bins,
    sum((found_share - trained_share) * ln(found_share / trained_share)) AS psi,
    CAST(sum(if(trained = 0, found, 0)) AS BIGINT) AS unseen_rows
FROM shares
GROUP BY ALL
