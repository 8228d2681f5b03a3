"""Connected components, as the text operators use them."""

from fareline.operators.components import components

__all__ = ["components"]
