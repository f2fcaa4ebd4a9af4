"""Dataset spec and constants for classifying galaxies, quasars and stars by position, magnitude and redshift."""

from itertools import combinations, pairwise

from foldwise.dataset import DatasetSpec

CLASSES = ("GALAXY", "QSO", "STAR")
N_CLASSES = len(CLASSES)

# Photometric bands, ordered from blue to red. A colour index is the difference between two bands.
BANDS = ("u", "g", "r", "i", "z")
ADJACENT_COLORS = tuple(pairwise(BANDS))
SIX_COLORS = (("u", "g"), ("u", "r"), ("g", "r"), ("r", "i"), ("i", "z"), ("g", "i"))
ALL_COLORS = tuple(combinations(BANDS, 2))

MEASUREMENTS = ("alpha", "delta", *BANDS, "redshift")

SPEC = DatasetSpec(
    classes=CLASSES,
    numeric=MEASUREMENTS,
    categorical={
        "spectral_type": "spectral_code",
        "galaxy_population": "population_code",
    },
    tree_differences=ADJACENT_COLORS,
    network_differences=SIX_COLORS,
    ratios=(("g", "redshift"), ("i", "redshift")),
    quantile_bins={"delta": (100, 500)},
    crosses={"sky": ("alpha", "delta"), "uz": ("u", "z")},
)
CATEGORICALS = tuple(SPEC.categorical)

# Milky Way stars have near-zero redshift, so a star above this threshold is suspect.
IS_STAR = "class = 'STAR'"
IS_HIGH_REDSHIFT = "redshift > 0.05D"

# Exclusive upper bound of each redshift zone.
REDSHIFT_ZONES = {"near": 0.05, "low": 0.3, "mid": 1.0, "high": float("inf")}

# Sentinel value that external catalogues use for a missing measurement.
MISSING_MARKER = -9999.0

# The speed of light divided by a Hubble constant of 70 km/s/Mpc, in units of ten parsecs.
HUBBLE_DISTANCE = 299_792.458 / 70 * 1e5

# SQL expressions for the absolute magnitude in each band, using Hubble's law. Null unless redshift is positive.
ABSOLUTE_MAGNITUDES = {
    f"abs_{band}": f"{band} - 5 * log10(redshift * {HUBBLE_DISTANCE}D)"
    for band in BANDS
}
