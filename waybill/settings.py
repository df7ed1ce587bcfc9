"""Configuration shared by all pipeline stages."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date

# Default salt for reproducible local builds. It is public, so it provides no security.
PUBLIC_SALT = "salt-a"
LOCAL_MASKING_TAG = "personal_data"
UNPROTECTED_ENVIRONMENTS = ("dev", "test")

_PARSERS = {"str": str, "int": int, "float": float, "date": date.fromisoformat}


class UnsafeSettingsError(ValueError):
    """Raised when settings would expose tracking numbers, make surrogate keys predictable, or allow path traversal."""


@dataclass(frozen=True)
class Settings:
    """Environment, secrets and business thresholds.

    Attributes:
        environment: Environment name, used as the subdirectory under the lake root.
        salt: Secret salt used to hash surrogate keys.
        masking_tag: Masking policy tag applied to PII columns.
        owner: Team recorded in the audit columns.
        history_floor: Earliest event date covered by the warehouse.
        lookback_days: Number of days before the run date that an incremental build overwrites.
        retention_days: Number of days to retain raw data after landing.
        max_quarantine_percent: Maximum percentage of quarantined records allowed in a load.
        stale_warn_hours: Age of the latest scan above which the freshness check warns.
        stale_error_hours: Age of the latest scan above which the freshness check fails.
        silence_days: Number of days without a scan before an open parcel is considered lost.
    """

    environment: str = "dev"
    salt: str = field(default=PUBLIC_SALT, repr=False)
    masking_tag: str = LOCAL_MASKING_TAG
    owner: str = "@data-eng"
    history_floor: date = date(2026, 6, 1)
    lookback_days: int = 7
    retention_days: int = 90
    max_quarantine_percent: float = 1
    stale_warn_hours: int = 6
    stale_error_hours: int = 24
    silence_days: int = 14

    @classmethod
    def from_environment(cls, env_vars: Mapping[str, str] = os.environ) -> Settings:
        """Load the environment name from ``WAYBILL_ENV`` and all other fields from ``WAYBILL_<FIELD>``.

        Only unprotected environments fall back to the default salt and masking tag.
        """
        environment = env_vars.get("WAYBILL_ENV", cls.environment)
        overrides = (
            {}
            if environment in UNPROTECTED_ENVIRONMENTS
            else {"salt": "", "masking_tag": ""}
        )
        for setting in fields(cls):
            if (
                raw_value := env_vars.get(f"WAYBILL_{setting.name.upper()}")
            ) is not None:
                overrides[setting.name] = _PARSERS[setting.type](raw_value)
        return cls(**overrides | {"environment": environment})

    def require_safe(self) -> None:
        """Validate the environment name, masking tag and salt, raising ``UnsafeSettingsError`` if any is unsafe."""
        if not re.fullmatch(r"\w+", self.environment, re.ASCII):
            raise UnsafeSettingsError(
                f"environment {self.environment!r} is no plain name for a folder of the lake"
            )
        if not self.masking_tag:
            raise UnsafeSettingsError(
                "no masking tag is set, so tracking numbers would stay readable"
            )
        if not self.salt:
            raise UnsafeSettingsError(
                "no salt is set, so anyone could recompute the surrogate keys"
            )
        if (
            self.salt == PUBLIC_SALT
            and self.environment not in UNPROTECTED_ENVIRONMENTS
        ):
            raise UnsafeSettingsError(
                f"environment {self.environment!r} needs a secret salt"
            )


DEFAULT_SETTINGS = Settings()
