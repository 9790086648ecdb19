WITH latest AS (
    SELECT id, if(lower(magtype) IN ('mww', 'mwr'), 'moment', lower(magtype)) AS scale,
        mag_number AS mag
    FROM catalog_rows
    WHERE id <> '' AND mag_number BETWEEN -2 AND 10
        AND lower(magtype) IN ('ml', 'md', 'mb', 'mww', 'mwr')
    QUALIFY row_number() OVER (
        PARTITION BY id, scale ORDER BY updated DESC NULLS LAST, mag_number DESC
    ) = 1
), fitted AS (
    SELECT source.scale AS magtype, source.mag AS x, moment.mag AS y,
        count(*) OVER line >= 3 AND min(x) OVER line < max(x) OVER line AS fits,
        if(fits, regr_slope(y, x) OVER line, NULL) AS slope,
        if(fits, regr_intercept(y, x) OVER line, NULL) AS intercept
    FROM latest AS source JOIN latest AS moment USING (id)
    WHERE source.scale <> 'moment' AND moment.scale = 'moment'
    WINDOW line AS (PARTITION BY source.scale)
)
SELECT magtype, count(*) AS num_pairs, min(slope) AS slope, min(intercept) AS intercept,
    sqrt(avg((y - fitted.intercept - fitted.slope * x) ^ 2)) AS rmse
FROM fitted
GROUP BY magtype
