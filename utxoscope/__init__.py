"""utxoscope: privacy-protocol adoption analytics over a UTXO ledger, on Spark.

The library reads four ledger tables (blocks, transactions, inputs, outputs),
links each input to the output it spends, flags transactions whose shape
matches a privacy technique (CoinJoin, CoinSwap, CoinShuffle, stealth
addresses, or a rule the caller supplies) and turns the matches into
per-period adoption series normalised by transaction volume.

Everything is expressed as DataFrame operations so that Catalyst plans it and
the same code runs on a laptop or on a large cluster.
"""

from utxoscope.sources.ledger import Ledger, read_ledger

__all__ = ["Ledger", "read_ledger"]
