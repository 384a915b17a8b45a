"""Writers: per-year outputs, dated snapshots, new source versions and the audit log."""
