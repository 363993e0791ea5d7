"""Column functions: pure ``Column -> Column`` building blocks, all JVM-side."""

from skusync.functions.scalars import *
from skusync.functions.scalars import __all__
