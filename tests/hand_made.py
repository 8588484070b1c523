"""Synthetic tables and models small enough to compute every job's expected result by hand."""

from datetime import datetime
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq

from spindlewatch.models.trees import STORED_NODE
from spindlewatch.schema import FEATURES
from tests.odd_tables import HEADER
from tests.support import write_tables

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)

TELEMETRY = [
    (1, "A", "L", 300.0, 310.0, 1500, 10.0, 0, 0, 0, 0, 0, 0, 1),
    (2, "A", "L", 300.0, 310.0, 1500, 20.0, 100, 0, 0, 0, 0, 0, 0),
    (2, "A", "L", 300.0, 310.0, 1500, 20.0, 100, 0, 0, 0, 0, 0, 0),
    (3, "B", "M", 300.0, 310.0, 1500, 70.0, 200, 1, 0, 0, 1, 1, 0),
    (4, None, "x", 300.0, 299.0, 50, nan, 100, 1, 0, 0, 0, 0, None),
]
EXPORT_LINES = [
    (1, 1, f"{HEADER},Note"),
    (1, 2, "2,C,H,300,290,1500.0,40,5,1,0,0,0,0,0,fine"),
    (1, 3, "2,C,H,300,290,1500,40,5,1,0,0,0,0,0"),
    (1, 4, ""),
    (1, 5, "9,NA"),
    (2, 1, HEADER.replace("Type", "Kind")),
    (2, 2, "1,lost"),
]
SCORING_FEED = [
    (1, 1, 7, MONDAY, MONDAY, "L", "300", "310", "1500", "70", "210"),
    (1, 1, 7, MONDAY, MONDAY, "L", "300", "310", "1500", "70", "210"),
    (2, 1, 7, TUESDAY, TUESDAY, "M", "300", "310", "1500", "30", " 2.5e1 "),
    (3, 2, 8, MONDAY, TUESDAY, "H", "302", "310", "1500", "50", "160.5"),
    (4, 2, 8, TUESDAY, TUESDAY, "l", "0", "310", "1500", "7,5", "1"),
]
HOLDOUT_SCORES = [
    (3, "random_forest", 1, 1, 0.9),
    (2, "random_forest", 0, 1, 0.6),
    (4, "random_forest", 1, 0, 0.3),
    (1, "random_forest", 0, 0, 0.19996),
    (9, "random_forest", 0, 0, 0.1),
    (9, "random_forest", None, 0, nan),
]
DETECTOR_SCORES = [
    (1, "d", 0.0),
    (2, "d", 1.0),
    (4, "d", 2.0),
    (9, "d", 3.0),
    (3, "d", 8.0),
    (5, "d", None),
]


def stump(feature, threshold, left, right):
    return [
        (FEATURES.index(feature), threshold, 1, 2, 2, 0.0),
        (-1, 0.0, -1, -1, 1, left),
        (-1, 0.0, -1, -1, 1, right),
    ]


# The forest predicts 0.3 above 150 minutes of wear, plus 0.5 above an overstrain of 9,000. The booster's margin is
# +2 above 50 minutes and -2 otherwise. The detector scores 0.5 (an outlier) above 60 Nm and 0.25 otherwise.
TREES = [
    ("failure_forest", stump("tool_wear_min", 150.0, 0.0, 0.6)),
    ("failure_forest", stump("overstrain_torque_wear", 9000.0, 0.0, 1.0)),
    ("failure_booster", stump("tool_wear_min", 50.0, -2.0, 2.0)),
    ("outlier_forest", stump("torque_nm", 60.0, 2.0, 1.0)),
]
CUTOFFS = {"failure_forest": 0.5, "failure_booster": 0.5, "outlier_forest": 0.4}


def write_fixture_folder(data_dir, **overrides):
    """Write the fixture tables, with any overrides, and the three models to ``data_dir``."""
    tables = {
        "telemetry": TELEMETRY,
        "export_lines": EXPORT_LINES,
        "scoring_feed": SCORING_FEED,
        "holdout_scores": HOLDOUT_SCORES,
        "detector_scores": DETECTOR_SCORES,
    }
    write_tables(data_dir, **tables | overrides)
    shared_params = {
        "intercept": 0.0,
        "path_norm": 1.0,
        "score_min": 0.2,
        "score_max": 0.6,
    }
    models = [
        {"model_name": name, "cutoff": cutoff, **shared_params}
        for name, cutoff in CUTOFFS.items()
    ]
    pq.write_table(pa.Table.from_pylist(models), f"{data_dir}/saved_models.parquet")
    names, nodes = zip(*TREES)
    trees = {
        "tree_id": range(len(TREES)),
        "model_name": names,
        "nodes": pa.array(nodes, pa.list_(STORED_NODE)),
    }
    pq.write_table(pa.table(trees), f"{data_dir}/model_trees.parquet")
    return str(data_dir)
