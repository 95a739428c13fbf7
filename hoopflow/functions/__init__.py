"""Column expressions built only from Spark's own functions.

Each helper takes and returns a `Column`, so it stays inside whole-stage
code generation wherever it is used.
"""

from hoopflow.functions.columns import *
