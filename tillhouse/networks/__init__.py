"""Graph analytics on the shop's data: identity resolution and product co-purchase networks."""
