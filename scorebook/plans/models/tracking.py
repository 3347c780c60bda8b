"""Pitch tracking measurements."""

# Physically plausible range for each measurement. Excludes tracker error codes such as 999.9.
PLAUSIBLE_RANGES = {
    "release_speed": (40.0, 110.0),
    "release_spin_rate": (50.0, 4000.0),
    "pfx_x": (-3.0, 3.0),
    "pfx_z": (-3.0, 3.0),
}
