"""Column helpers shared by the jobs; every helper returns a JVM-side Column expression."""

from .columns import *
