"""Column expressions shared by the operators.  All run inside the JVM."""

from ridgeline.functions.columns import *
