"""Column predicates over locking and unlocking scripts.

Scripts are stored as lowercase hex, except that some parsers write
data-carrier outputs as the text ``OP_RETURN`` followed by hex. All tests here
are case-sensitive and NULL-safe in the sense that a NULL script never matches
(the predicates return NULL, which filters and ``coalesce`` treat as false).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the data-carrier exclusion in text mode: a SQL LIKE pattern, so the
# underscore matches any one character.
OP_RETURN_TEXT_LIKE = "%OP_RETURN%"
# Hex opcode that starts a data-carrier (OP_RETURN) script.
OP_RETURN_HEX_PREFIX = "6a"
# Stealth-marker shapes the detector accepts: (prefix, exact length in hex characters).
STEALTH_SHAPES = (("6a26", 70), ("2102", 68), ("2103", 68))
# Prefix the written stealth criterion uses, at any length.
STEALTH_DOCUMENTED_PREFIX = "6a26"
# A bare 2-of-2 multisig script: OP_2, two pushes of a 33-byte compressed key, OP_2 OP_CHECKMULTISIG.
MULTISIG_2OF2 = "52(?:210[23][0-9a-f]{64}){2}52ae"


def op_return_text(script: Column) -> Column:
    """Script text contains OP_RETURN (underscore matches any character)."""
    return script.like(OP_RETURN_TEXT_LIKE)


def op_return_hex(script: Column) -> Column:
    """Hex script starts with the OP_RETURN opcode."""
    return script.startswith(OP_RETURN_HEX_PREFIX)


def data_carrier(script: Column, mode: str = "text") -> Column:
    """Data-carrier test in the given mode: ``text``, ``hex`` or ``either``."""
    if mode == "text":
        return op_return_text(script)
    if mode == "hex":
        return op_return_hex(script)
    if mode == "either":
        return op_return_hex(script) | op_return_text(script)
    raise ValueError(f"unknown data-carrier mode {mode!r}; use 'text', 'hex' or 'either'")


def stealth_script(script: Column) -> Column:
    """Script has one of the stealth-marker shapes (prefix plus exact length)."""
    length = F.length(script)
    cond = None
    for prefix, size in STEALTH_SHAPES:
        part = script.startswith(prefix) & (length == size)
        cond = part if cond is None else (cond | part)
    return cond


def stealth_shape(script: Column) -> Column:
    """``data`` for a 6a26 marker, ``pubkey`` for a 21xx marker, else NULL."""
    return (F.when(script.startswith("6a26") & (F.length(script) == 70), F.lit("data"))
            .when((script.startswith("2102") | script.startswith("2103")) & (F.length(script) == 68),
                  F.lit("pubkey")))


def stealth_documented(script: Column) -> Column:
    """Written stealth criterion: starts with 6a26, whatever the length."""
    return script.startswith(STEALTH_DOCUMENTED_PREFIX)


def multisig_2of2_script(script: Column) -> Column:
    """The whole locking script is a bare 2-of-2 multisig."""
    return script.rlike(f"^{MULTISIG_2OF2}$")


def multisig_2of2_spend(script_sig: Column) -> Column:
    """The unlocking script ends with a 2-of-2 multisig redeem script."""
    return script_sig.rlike(f"{MULTISIG_2OF2}$")
