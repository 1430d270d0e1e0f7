"""Reference SQL that states what a job returns, in plain SQL.

Short statements are module constants beside the job's code (``*_SQL``);
long ones are ``.sql`` files beside the module.  They read the stored tables
by name and serve as an independent check of the DataFrame plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_file(package: str, *names: str) -> str:
    """Text of ``<package>/<name>.sql`` inside this library; several names make one statement."""
    return "".join((_HERE / package / f"{name}.sql").read_text() for name in names)
