"""Reference SQL for queries whose result can be stated exactly.

Each ``sql/<query>.sql`` file states, in plain SQL over the ledger tables
(``blocks``, ``txs``, ``tx_in``, ``tx_out``, ``chain_events``), what the Spark job
of the same name returns. They are written independently of the Spark plans
(for example, the detectors' input weighting is spelled out as the explicit
join of inputs and outputs) and serve as executable specifications in tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("utxoscope.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return (resources.files("utxoscope.plans") / "sql" / f"{name}.sql").read_text()
