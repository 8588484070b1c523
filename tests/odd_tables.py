"""Small edge-case tables. All values, including the corrupted text, are synthetic test data."""

import json
from datetime import datetime, timedelta
from math import inf, nan

from spindlewatch.schema import INPUTS, SOURCE_NAMES
from tests.support import make_reading

TELEMETRY = [
    *(
        make_reading(
            udi,
            product_id=f"P{udi % 7}",
            product_type="LLMH"[udi % 4],
            air_temp_k=296 + udi * 7 % 83 / 10,
            process_temp_k=306 + udi * 11 % 71 / 10,
            rotational_speed_rpm=1200 + udi * 37 % 900,
            torque_nm=15 + udi * 131 % 570 / 10,
            tool_wear_min=udi * 53 % 250,
            machine_failure=int(udi % 6 == 0),
            osf=int(udi % 12 == 0),
            hdf=int(udi % 18 == 0),
        )
        for udi in range(1, 61)
    ),
    *[make_reading(7, product_id="mass")] * 40,
    make_reading(1, product_id=None, torque_nm=nan),
    make_reading(1, product_id=None, torque_nm=None),
    make_reading(1, product_id="", product_type="H", machine_failure=1, twf=1, pwf=1),
    make_reading(-5, product_id="é", product_type="l"),
    make_reading(-5, product_id="Z", product_type=" L"),
    make_reading(61, product_id="NA", product_type=""),
    make_reading(
        62,
        product_id="only gaps",
        product_type=None,
        torque_nm=inf,
        machine_failure=None,
    ),
    make_reading(63, air_temp_k=-inf, process_temp_k=inf),
    make_reading(64, air_temp_k=0.0),
    make_reading(65, air_temp_k=nan, process_temp_k=36.6),
    make_reading(66, air_temp_k=310.0, process_temp_k=310.0),
    make_reading(
        67,
        air_temp_k=273.15,
        process_temp_k=373.15,
        rotational_speed_rpm=100,
        torque_nm=0.1,
    ),
    make_reading(68, rotational_speed_rpm=10001, torque_nm=-3.0, tool_wear_min=-1),
    make_reading(
        69, rotational_speed_rpm=None, tool_wear_min=1001, machine_failure=2, twf=2
    ),
    make_reading(70, rnf=1, twf=None),
    make_reading(71, rnf=1, hdf=1),
    make_reading(
        72, machine_failure=1, twf=None, hdf=None, pwf=None, osf=None, rnf=None
    ),
    (73, *[None] * 13),
]

HEADER = ",".join(SOURCE_NAMES.values())
_REVERSED_HEADER = ",".join(f'"{name}"' for name in reversed(SOURCE_NAMES.values()))
_EXPORT_FILES = {
    1: [
        HEADER,
        "7,L7,L,300.1,310.2,1500,40.5,10,0,0,0,0,0,0",
        "7,L7,L,300.1,310.2,1500.0,40.50,1e1,0,0,0,0,0,0",
        "",
        "100,L100",
        "101,L101,L,300,310,1500,40,10,0,0,0,0,0,0,",
        'NA,"NULL",null,nan,N/A,NaN,,"",1,0,0,0,0,0',
        ",,,,,,,,,,,,,",
        " ",
        '102,"a,""b""", l ,25.0,24.0,1500.5,1e999, 12 ,3000000000,+1,-0.0,1d,0x1,one',
        "99999999999999999999,L1,L,Infinity,310,99,600,1001,1,0,0,0,0,0",
    ],
    2: [
        "\ufeff" + _REVERSED_HEADER + ",note,UDI",
        '0,0,0,0,0,1,5,60,1300,311,302,M,M7,7,"x, y",555',
        "1,0",
    ],
    3: [HEADER.replace(",", ";"), "1;L1;L;300;310;1500;40;10;0;0;0;0;0;0", ""],
    4: [HEADER],
    5: ["", "8,L8,L,300,310,1500,40,10,0,0,0,0,0,0"],
    6: [HEADER.replace("Type", "type").replace("RNF", "RNF ") + ",,x,x", "9"],
    8: ["\ufeff"],
}
EXPORT_LINES = [
    *(
        (file_id, line_no, text)
        for file_id, lines in _EXPORT_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ),
    (7, 2, "10,L10,L,300,310,1500,40,10,0,0,0,0,0,0"),
    (7, 3, ""),
]

START_TIME = datetime(2025, 3, 1, 23, 0)
HEALTHY_INPUTS = ("M", "298.0", "308.0", "1500", "40.0", "20")


def make_feed_record(
    record_id, inputs=HEALTHY_INPUTS, batch_id=1, machine_id=1, hours=0, **overrides
):
    """Build a scoring feed row measured ``hours`` after START_TIME. With ``hours=None``, ``measured_at`` is null."""
    measured_at = None if hours is None else START_TIME + timedelta(hours=hours)
    return (
        record_id,
        batch_id,
        machine_id,
        measured_at,
        START_TIME,
        *(dict(zip(INPUTS, inputs)) | overrides).values(),
    )


SCORING_FEED = [
    *(
        make_feed_record(
            row[0],
            [str(value) for value in row[2:8]],
            10 + row[0] % 3,
            row[0] % 9,
            hours=row[0] % 50,
        )
        for row in TELEMETRY[:60]
    ),
    *[
        make_feed_record(
            100, ("L", "302.5", "311.2", "1280", "65.5", "220"), machine_id=20
        )
    ]
    * 30,
    make_feed_record(101, ("H", "300.5", "310.2", "2750", "6.5", "95"), machine_id=20),
    make_feed_record(
        102, ("L", " 304.1 ", "+312.3", "1.32e3", "52.", ".5"), machine_id=None
    ),
    make_feed_record(103, hours=None, machine_id=21),
    make_feed_record(104, torque_nm="-700", machine_id=22, hours=-500),
    make_feed_record(
        105, batch_id=2, machine_id=20, hours=99, product_type=None, tool_wear_min=None
    ),
    *[make_feed_record(106, batch_id=2, product_type="l")] * 2,
    make_feed_record(107, batch_id=2, product_type="l", torque_nm="40,5"),
    make_feed_record(108, batch_id=2, product_type="L "),
    make_feed_record(109, batch_id=3, air_temp_k="-0.0"),
    make_feed_record(
        110, batch_id=3, process_temp_k="NaN", rotational_speed_rpm="1e999"
    ),
    make_feed_record(111, batch_id=4, torque_nm="40\n", tool_wear_min="\t5"),
    make_feed_record(112, batch_id=4, torque_nm="４０", tool_wear_min="5d"),
    make_feed_record(113, batch_id=4, tool_wear_min="9" * 5000),
]

_SCORES = (0.0, 0.05, 0.19996, 0.2, 0.35, 0.49996, 0.5, 0.59996, 0.6, 0.95, 1.0)
HOLDOUT_SCORES = [
    *(
        (
            udi,
            model,
            int(udi * step % 11 > 6 or udi % 13 == 0),
            int(udi * step % 11 > 5),
            _SCORES[udi * step % 11],
        )
        for model, step in (
            ("random_forest", 3),
            ("boosted_trees", 3),
            ("logistic_balanced", 5),
        )
        for udi in range(1, 81)
    ),
    *(
        (udi, "logistic_unweighted", int(udi > 30), int(udi > 30), udi / 41)
        for udi in range(1, 41)
    ),
    *[(7, "logistic_balanced", 0, 1, 0.7)] * 90,
    *((udi, "no_failures", 0, 0, udi / 10) for udi in range(1, 5)),
    *((udi, "only_failures", 1, udi % 2, 0.5) for udi in range(1, 5)),
    (1, "never_judged", None, 1, 0.3),
    (1, "never_judged", 1, 1, nan),
    (2, "never_judged", 1, None, 0.1),
    (3, "never_judged", 2, 0, 0.9),
    (12, "never_judged", 1, 0, None),
    (5, "never_judged", 0, 1, inf),
    (6, "beyond_range", 1, 1, 1.5),
    (6, "beyond_range", 0, 1, 1.25),
    (6, "beyond_range", 0, 0, -0.0),
    (6, "beyond_range", 1, 0, 0.0),
]

DETECTOR_SCORES = [
    *((udi, "fine", udi * 29 % 97 / 100) for udi in range(-5, 90)),
    *[(7, "fine", 0.4)] * 50,
    (7, "fine", 7.5),
    *((udi, "coarse", udi % 3 / 4 - 1) for udi in range(1, 40)),
    *((udi, "constant", 0.5) for udi in range(1, 9)),
    (6, "single", 0.9),
    (1, "unusable", nan),
    (2, "unusable", None),
    (3, "fine", -inf),
]

REQUEST_RECORD = dict(
    zip((SOURCE_NAMES[name] for name in INPUTS), ("M", 298.0, 308.0, 1500, "40.0", 20))
)
SCORING_REQUESTS = [
    (request_id, START_TIME, payload)
    for request_id, payload in enumerate(
        [
            json.dumps(REQUEST_RECORD),
            json.dumps([REQUEST_RECORD] * 3),
            None,
            "[]",
            '{"Type":',
        ]
    )
]

TABLES = {
    "telemetry": TELEMETRY,
    "export_lines": EXPORT_LINES,
    "scoring_feed": SCORING_FEED,
    "scoring_requests": SCORING_REQUESTS,
    "holdout_scores": HOLDOUT_SCORES,
    "detector_scores": DETECTOR_SCORES,
}
