"""Writers for files, archives, FTP directories, topics and tables."""
