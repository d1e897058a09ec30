SELECT * FROM {{converted_readings}} WHERE is_valid
