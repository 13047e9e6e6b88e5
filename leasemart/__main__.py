"""Command-line entry point."""

from leasemart.cli import main

if __name__ == "__main__":
    main()
