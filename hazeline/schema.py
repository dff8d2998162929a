"""Column names, feature sets and seasons shared by every job."""

# Station measures mapped to their headers in the monitoring network's CSV files.
CORE_HEADERS = {
    "pm25": "PM2.5 (µg/m³)",
    "pm10": "PM10 (µg/m³)",
    "nitric_oxide": "NO (µg/m³)",
    "no2": "NO2 (µg/m³)",
    "nox": "NOx (ppb)",
    "nh3": "NH3 (µg/m³)",
    "so2": "SO2 (µg/m³)",
    "co": "CO (mg/m³)",
    "ozone": "Ozone (µg/m³)",
    "air_temp": "AT (°C)",
    "rh": "RH (%)",
    "ws": "WS (m/s)",
    "wd": "WD (deg)",
    "rf": "RF (mm)",
    "bp": "BP (mmHg)",
    "sr": "SR (W/mt2)",
}
# Measures that most cities never report; cleaning drops them.
SPARSE_HEADERS = {
    "o_xylene": "O Xylene (µg/m³)",
    "xylene": "Xylene (µg/m³)",
    "toluene": "Toluene (µg/m³)",
    "eth_benzene": "Eth-Benzene (µg/m³)",
    "mp_xylene": "MP-Xylene (µg/m³)",
    "vws": "VWS (m/s)",
}
MEASURE_HEADERS = CORE_HEADERS | SPARSE_HEADERS
TIMESTAMP_HEADER = "Timestamp"

CORE_MEASURES = tuple(CORE_HEADERS)
SPARSE_MEASURES = tuple(SPARSE_HEADERS)
ALL_MEASURES = CORE_MEASURES + SPARSE_MEASURES

WEATHER_VARIABLES = ("u10", "v10", "t2m", "d2m", "sp", "blh")

# Satellite pollutants mapped to column names; the prefix avoids collisions with the ground measures.
SATELLITE_COLUMNS = {
    "HCHO": "sat_hcho",
    "NO2": "sat_no2",
    "SO2": "sat_so2",
    "CO": "sat_co",
}
SATELLITE_MEASURES = tuple(SATELLITE_COLUMNS.values())

CITY_DAY_KEYS = ["city", "obs_date"]
CITY_MONTH_KEYS = ["city", "month_no"]
PIXEL_KEYS = ["pixel_row", "pixel_col"]

TARGET = "pm25"
PREDICTION = "pred_pm25"
MONTHLY_MEASURES = CORE_MEASURES + SATELLITE_MEASURES
MONTHLY_FEATURES = tuple(measure for measure in MONTHLY_MEASURES if measure != TARGET)

# Feature sets for the daily models; each extends the previous one.
BASE_FEATURES = ("no2", "so2", "co", "ozone", "air_temp", "rh", "ws", "rf", "bp")
CALENDAR_FEATURES = (*BASE_FEATURES, "month_no", "day_of_year", "city_id")
WEATHER_FEATURES = (*CALENDAR_FEATURES, *WEATHER_VARIABLES)
FIRE_FEATURES = (*WEATHER_FEATURES, "fire_count")
DAILY_FEATURES = (*FIRE_FEATURES, "pm25_lag1")
FEATURE_SETS = {
    "base": BASE_FEATURES,
    "calendar": CALENDAR_FEATURES,
    "weather": WEATHER_FEATURES,
    "fire": FIRE_FEATURES,
    "lag": DAILY_FEATURES,
}

# Month numbers for each season.
ALL_MONTHS = tuple(range(1, 13))
BURNING_MONTHS = (10, 11, 12, 1)
STUBBLE_MONTHS = (10, 11)
FOREST_MONTHS = (3, 4, 5)
COMPOSITE_SEASONS = {"burning": BURNING_MONTHS, "forest": FOREST_MONTHS}
FIRE_SEASONS = {"stubble": STUBBLE_MONTHS, "forest": FOREST_MONTHS}
