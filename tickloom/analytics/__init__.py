"""Reports and analyses built on prices, signals and fact tables."""
