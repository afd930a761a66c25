"""DataFrame operators the loads are built from."""
