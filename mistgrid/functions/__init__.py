"""Column expressions shared by the operators; all run inside the JVM."""

from mistgrid.functions.cells import (
    CELL_TYPE,
    DIST_TYPE,
    MASS_TYPE,
    PROB_TYPE,
    cells_valid_order,
    format_cell,
    format_line,
    format_prob,
    to_prob,
)

__all__ = [
    "CELL_TYPE",
    "DIST_TYPE",
    "MASS_TYPE",
    "PROB_TYPE",
    "cells_valid_order",
    "format_cell",
    "format_line",
    "format_prob",
    "to_prob",
]
