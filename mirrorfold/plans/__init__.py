"""Named jobs: each reads input tables from a data folder and composes operators."""
