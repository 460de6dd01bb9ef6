"""Graph analysis of file sharing between accounts."""
