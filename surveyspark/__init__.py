"""Household-survey analytics on Spark DataFrames.

The package links household, women's and children's record files, derives
analysis variables from declarative specs, and runs weighted crosstabs,
collinearity screens and design-based logistic regressions for many surveys at
once.  Every operator takes and returns DataFrames; the only values that reach
the Spark driver are per-model summaries whose size is fixed by the model specs,
never by the number of rows.
"""

__version__ = "0.1.0"
