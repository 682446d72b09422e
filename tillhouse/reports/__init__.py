"""Reports on products, customers, revenue, payments and shipping.

Unlike the marts, these count each order total once and compute line revenue as quantity * price.
"""
