"""Jobs that write data: loads, syncs, snapshots, exports and report runs."""
