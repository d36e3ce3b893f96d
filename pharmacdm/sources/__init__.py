"""Reading the input tables and writing standard, staged and CDM layers."""

from pharmacdm.sources.inputs import read_inputs, read_table
from pharmacdm.sources.sinks import read_layer, write_layer

__all__ = ["read_inputs", "read_table", "read_layer", "write_layer"]
