"""Silver layer: clean raw readings into one valid value per station, pollutant and hour."""
