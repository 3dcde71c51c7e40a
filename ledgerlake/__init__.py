"""ledgerlake: a Spark lakehouse for a shop's customer, order and payment data.

Raw customer, order and payment records are refined through staging and
intermediate layers into a customer dimension and an order fact, graded by
quality tables and checked by declared data tests. Every step is a DataFrame
transformation, so Spark plans and executes the work.
"""

__version__ = "0.1.0"
