SELECT feature, bin, goods, bads, ln(good_share / bad_share) AS woe,
    sum((good_share - bad_share) * woe) OVER (PARTITION BY feature) AS information_value
FROM (
    SELECT *, (goods + 0.5) / sum(goods + 0.5) OVER (PARTITION BY feature) AS good_share,
        (bads + 0.5) / sum(bads + 0.5) OVER (PARTITION BY feature) AS bad_share
    FROM (
        SELECT feature, bin, count(*) FILTER (target_default = 0) AS goods, count(*) FILTER (target_default = 1) AS bads
        FROM ${binned_features}
        WHERE dataset = 'training'
        GROUP BY ALL
    )
)
