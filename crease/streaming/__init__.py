"""Incremental and streaming maintenance of deliveries and the views derived from them."""
