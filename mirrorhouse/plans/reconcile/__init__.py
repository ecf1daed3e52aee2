"""Reconcile the warehouse (EDW) export with the hub (DHUB) export."""
