"""Readers for the source tables and the versioned layer storage."""

from ridestack.sources.rides import read_appends, read_rides, read_storage_files, table_path
from ridestack.sources.warehouse import Warehouse, shared_folder

__all__ = ["Warehouse", "read_appends", "read_rides", "read_storage_files", "shared_folder", "table_path"]
