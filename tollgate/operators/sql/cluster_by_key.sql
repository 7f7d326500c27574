FROM $warehouse
