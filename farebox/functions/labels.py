"""Names of realtime code values, as the realtime specification defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# VehiclePosition.VehicleStopStatus values.
CURRENT_STATUS = {0: "INCOMING_AT", 1: "STOPPED_AT", 2: "IN_TRANSIT_TO"}

# VehiclePosition.CongestionLevel values.
CONGESTION_LEVEL = {
    0: "UNKNOWN_CONGESTION_LEVEL",
    1: "RUNNING_SMOOTHLY",
    2: "STOP_AND_GO",
    3: "CONGESTION",
    4: "SEVERE_CONGESTION",
}

# VehiclePosition.OccupancyStatus values.
OCCUPANCY_STATUS = {
    0: "EMPTY",
    1: "MANY_SEATS_AVAILABLE",
    2: "FEW_SEATS_AVAILABLE",
    3: "STANDING_ROOM_ONLY",
    4: "CRUSHED_STANDING_ROOM_ONLY",
    5: "FULL",
    6: "NOT_ACCEPTING_PASSENGERS",
    7: "NO_DATA_AVAILABLE",
    8: "NOT_BOARDABLE",
}

CODE_TABLES = {
    "current_status": CURRENT_STATUS,
    "congestion_level": CONGESTION_LEVEL,
    "occupancy_status": OCCUPANCY_STATUS,
}


def label(code_type: str, code: Column) -> Column:
    """The name of ``code`` in the given code table; NULL for unknown codes."""
    table = CODE_TABLES[code_type]
    pairs = []
    for key, name in table.items():
        pairs += [F.lit(key), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), code)
