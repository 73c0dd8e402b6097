"""Field layout of a connection record.

A record is a headerless comma-separated line of 41 positional fields, or 42
when a label is appended.  The names follow the published KDD Cup 1999 field
list.  Fields 1 and 2 are the tags that route a verdict; field 3 (``flag``) is
carried but never scored; the other 38 fields form the feature vector.
"""

from __future__ import annotations

# All 41 record fields, in line order.
RECORD_FIELDS = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins",
    "logged_in", "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files",
    "num_outbound_cmds", "is_host_login", "is_guest_login", "count",
    "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate",
    "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
]

LABEL_FIELD = "label"

# Text fields: the two routing tags and the connection flag.
TEXT_FIELDS = ["protocol_type", "service", "flag"]
TAG_FIELDS = ["protocol_type", "service"]

# Binary indicator fields: whole numbers that augmentation leaves untouched.
FLAG_FIELDS = ["land", "logged_in", "is_host_login", "is_guest_login"]

# Fractions in [0, 1], written with two decimals.
RATE_FIELDS = [f for f in RECORD_FIELDS if f.endswith("_rate")]

# Whole-number counters that augmentation jitters.
COUNT_FIELDS = [
    f for f in RECORD_FIELDS
    if f not in TEXT_FIELDS and f not in FLAG_FIELDS and f not in RATE_FIELDS
]

# The 38 numeric fields, in record order, that make up a feature vector.
FEATURE_FIELDS = [f for f in RECORD_FIELDS if f not in TEXT_FIELDS]

# Whole-number fields (counts and flags) are typed BIGINT, rates DOUBLE.
WHOLE_FIELDS = [f for f in FEATURE_FIELDS if f not in RATE_FIELDS]

FIELD_INDEX = {name: i for i, name in enumerate(RECORD_FIELDS)}

N_FIELDS = len(RECORD_FIELDS)
N_FEATURES = len(FEATURE_FIELDS)

# Default model size: 100 centres over the 38 features.
DEFAULT_K = 100
DEFAULT_DIM = N_FEATURES

assert N_FIELDS == 41 and N_FEATURES == 38
assert len(COUNT_FIELDS) == 19 and len(RATE_FIELDS) == 15


def spark_type(name: str) -> str:
    """SQL type of a parsed record field."""
    if name in TEXT_FIELDS or name == LABEL_FIELD:
        return "STRING"
    if name in RATE_FIELDS:
        return "DOUBLE"
    return "BIGINT"
