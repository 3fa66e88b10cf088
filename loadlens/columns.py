"""Column names shared across the library."""

POWER = "global_active_power"
MEASURES = (POWER, "global_reactive_power", "voltage", "global_intensity")
SUB_METERS = ("sub_metering_1", "sub_metering_2", "sub_metering_3")

# Default features for the power models, and all features a batch run can be configured to use.
FEATURES = ("hour", "day_of_week", "month", "year", "is_peak_hour")
SUPPORTED_FEATURES = (
    *FEATURES,
    "day_of_month",
    *(name for name in MEASURES if name != POWER),
)

# Maps logger file header fields to column names.
HEADER_TO_COLUMN = {
    "Date": "reading_date",
    "Time": "reading_time",
    "Global_active_power": "global_active_power",
    "Global_reactive_power": "global_reactive_power",
    "Voltage": "voltage",
    "Global_intensity": "global_intensity",
    "Sub_metering_1": "sub_metering_1",
    "Sub_metering_2": "sub_metering_2",
    "Sub_metering_3": "sub_metering_3",
}
REQUIRED_HEADER = tuple(
    field for field, name in HEADER_TO_COLUMN.items() if name not in SUB_METERS
)
