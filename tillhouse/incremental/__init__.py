"""Apply incremental updates to existing tables instead of rebuilding them.

Records can be duplicated or arrive out of order, and any job may fail partway through. Every job
here is therefore idempotent and reaches the same final state regardless of batch order.
"""
