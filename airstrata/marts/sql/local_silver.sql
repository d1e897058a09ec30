SELECT *, timezone('Europe/Warsaw', timezone('UTC', hour_utc)) AS wall_time FROM {{silver}}
