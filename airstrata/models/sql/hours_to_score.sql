SELECT location_id, pollutant, hour_utc, value FROM {{silver}} WHERE hour_utc >= '2025-12-02'
