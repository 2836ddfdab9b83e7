"""Clinical constants: item codes in the hospital tables, plausible value ranges and derived feature names."""

# Chart item code -> vital sign.
VITAL_ITEMS = {
    220045: "hr",
    220052: "map",
    220179: "sbp",
    220277: "spo2",
    220210: "rr",
    223762: "temp_c",
    678: "temp_c",
    220739: "gcs_eye",
    223901: "gcs_motor",
    223900: "gcs_verb",
    223835: "fio2",
    220339: "peep",
}
FAHRENHEIT_ITEM = 678
FIO2_ITEM = 223835
ROOM_AIR_PERCENT = 21

# Vital sign -> (min, max) physiologically possible values.
VITAL_BOUNDS = {
    "hr": (0, 300),
    "map": (0, 300),
    "sbp": (0, 400),
    "spo2": (0, 100),
    "rr": (0, 60),
    "temp_c": (25, 45),
    "gcs_eye": (1, 4),
    "gcs_motor": (1, 6),
    "gcs_verb": (1, 5),
    "fio2": (0.21, 1),
    "peep": (0, 35),
}

# Laboratory item code -> test.
LAB_ITEMS = {
    50813: "lactate",
    50912: "creatinine",
    51006: "bun",
    51301: "wbc",
    51222: "hemoglobin",
    51265: "platelets",
    50983: "sodium",
    50971: "potassium",
    50882: "bicarbonate",
    50885: "bilirubin",
    51002: "troponin",
    51237: "inr",
    50820: "ph",
    50821: "pao2",
    50818: "paco2",
    50931: "glucose",
}

# Item codes for treatments and urine output.
VASOPRESSOR_ITEMS = (221906, 221289, 221662, 222315, 221749, 221653)
VENTILATION_ITEMS = (225792,)
DIALYSIS_ITEMS = (225441, 225805)
URINE_ITEMS = (226559, 226560, 226561, 226584, 226563, 226564)

# Urine output below this rate counts as oliguria.
OLIGURIA_ML_PER_HOUR = 35

# Care units that get an indicator column, and the regex that identifies unplanned admissions.
CARE_UNITS = ("MICU", "SICU", "CCU", "CVICU", "NICU", "TSICU", "MICU/SICU")
EMERGENCY_PATTERN = "EMERGENCY|URGENT"

# Request field -> (min, max) accepted values.
REQUEST_RANGES = {
    "age": (18, 100),
    "pre_icu_hours": (0, 500),
    "los_days": (0, 60),
    "hr_max": (40, 250),
    "hr_min": (20, 200),
    "sbp_min": (40, 250),
    "map_min": (20, 150),
    "rr_max": (5, 60),
    "spo2_min": (50, 100),
    "fio2_max": (0, 100),
    "temp_c_max": (32, 42),
    "gcs_total_mean": (3, 15),
    "gcs_eye_min": (1, 4),
    "gcs_motor_min": (1, 6),
    "gcs_verb_min": (1, 5),
    "lab_lactate": (0, 25),
    "lab_creatinine": (0.1, 20),
    "lab_bun": (0, 200),
    "lab_wbc": (0, 150),
    "lab_hemoglobin": (0, 25),
    "lab_sodium": (100, 170),
    "lab_potassium": (2, 10),
    "lab_glucose": (50, 600),
    "lab_ph": (6.8, 7.8),
    "total_urine_ml": (0, 10000),
    "fluid_balance_ml": (-5000, 10000),
    "vaso_flag": (0, 1),
    "vaso_max_rate": (0, 5),
}

MISSING_SUFFIX = "_was_missing"
VITALS = tuple(VITAL_BOUNDS)
VITAL_STATISTICS = ("delta", "first", "last", "max", "mean", "min", "n_obs", "std")
LABS = tuple(LAB_ITEMS.values())
UNIT_FLAGS = {unit: "unit_" + unit.lower().replace("/", "_") for unit in CARE_UNITS}

STATIC_FEATURES = (
    "age",
    "pre_icu_hours",
    "los_days",
    "gender_male",
    "emergency_flag",
    *UNIT_FLAGS.values(),
)
VITAL_FEATURES = (
    *(
        f"{vital}_{statistic}"
        for statistic in VITAL_STATISTICS
        for vital in sorted(VITALS)
    ),
    *(vital + MISSING_SUFFIX for vital in VITALS),
)
LAB_FEATURES = (
    *(f"lab_{lab}" for lab in sorted(LABS)),
    *(f"lab_{lab}{MISSING_SUFFIX}" for lab in LABS),
)
FLUID_FEATURES = (
    "total_input_ml",
    "total_urine_ml",
    "urine_n_obs",
    "fluid_balance_ml",
    "urine_rate_ml_hr",
    "fluid_negative_flag",
    "oliguria_flag",
)
VASOPRESSOR_FEATURES = ("vaso_flag", "vaso_max_rate")

# Feature matrix columns: stay identifiers and label, followed by the features.
STAY_COLUMNS = ("stay_id", "intime", "label")
FEATURES = (
    *STATIC_FEATURES,
    *VITAL_FEATURES,
    *LAB_FEATURES,
    *FLUID_FEATURES,
    *VASOPRESSOR_FEATURES,
)


def is_flag(feature: str) -> bool:
    """Return whether a feature is stored as an integer 0/1 indicator rather than a double."""
    return feature.startswith(("gender_", "unit_")) or feature.endswith(
        ("_flag", MISSING_SUFFIX)
    )
