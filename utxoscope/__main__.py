"""Command line: ``python -m utxoscope <ledger_dir> <out_dir> [detector ...]`` runs the full study."""

from __future__ import annotations

import sys

from utxoscope.operators.detectors import STUDY_DETECTORS
from utxoscope.plans.study import print_summary, run_study
from utxoscope.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    spark = build_session()
    summary = run_study(spark, argv[0], argv[1], argv[2:] or STUDY_DETECTORS)
    print_summary(summary)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
