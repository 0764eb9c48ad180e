"""Read job exports as a downstream consumer would."""

from pathlib import Path

import pandas as pd


def read_export(export_dir: Path) -> pd.DataFrame:
    """Read the CSV export in ``export_dir``, which must contain exactly one version."""
    (version_dir,) = export_dir.iterdir()
    part_files = sorted((version_dir / "data").glob("*.csv"))
    return pd.concat(
        [pd.read_csv(path, float_precision="round_trip") for path in part_files]
    )
