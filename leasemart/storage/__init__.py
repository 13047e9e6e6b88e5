"""Storage for output and intermediate tables on the cluster's shared file system."""
