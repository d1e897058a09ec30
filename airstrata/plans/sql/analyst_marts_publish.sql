-- The marts stay empty unless the transform's audit passed.
WITH sizes(mart, size) AS (
    SELECT 'gold_station_overview', count(*) FROM {{dashboard_views}}
    UNION ALL SELECT 'gold_station_months', count(*) FROM {{station_monthly}}
    UNION ALL SELECT 'gold_yearly_exceedances', count(*) FROM {{exceedance_days}}
    UNION ALL SELECT 'gold_seasonality', count(*) FROM {{seasonality}}
    UNION ALL SELECT 'gold_daily_cycle', count(*) FROM {{diurnal_profile}}
    UNION ALL SELECT 'gold_region_ranks', count(*) FROM {{region_ranking}}
    UNION ALL SELECT 'gold_ozone_fits', count(*) FROM {{o3_no2_relation}}
    UNION ALL SELECT 'gold_completeness', count(*) FROM {{completeness_monthly}}
)
SELECT mart, if(EXISTS {{transform_publish}}, size, 0) AS row_count FROM sizes
