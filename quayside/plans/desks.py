"""Send rejected policy records to the desk that can mend them, as a dataflow document.

Records whose policy number or plate is empty go to the desk that knows contracts, records with a
missing or impossible driver age to the one that asks drivers. A record may need both. What passes
all checks is complete.
"""

from __future__ import annotations

from quayside.sources.files import EXACT_TIMES

IDENTITY = [{"field": field, "validations": ["notEmpty"]} for field in ("policy_number", "plate_number")]
DRIVER = [{"field": "driver_age", "validations": ["notNull", "validAge"]}]
#: What the sinks take, by the names that the steps bind.
SINKS = ("identity_ko", "driver_ko", "complete_ok")


def desks_document(source_path: str, schema: str, out_dir: str) -> dict:
    """Check the JSON Lines at ``source_path``, read with ``schema``; each of ``SINKS`` gets a folder below ``out_dir``."""
    steps = [
        {"name": name, "type": "validate_fields", "params": {"input": rows, "validations": checks}}
        for name, rows, checks in (("identity", "policies", IDENTITY), ("driver", "policies", DRIVER), ("complete", "identity_ok", DRIVER))
    ]
    sinks = [{"name": name, "input": name, "paths": [f"{out_dir}/{name}"], "format": "json", "saveMode": "overwrite", "options": EXACT_TIMES} for name in SINKS]
    source = {"name": "policies", "path": source_path, "format": "json", "schema": schema}
    return {"dataflows": [{"name": "rejects-by-desk", "sources": [source], "transformations": steps, "sinks": sinks}]}
