"""Command-line interface: ``python -m phoneshelf.llm JOB --data-dir DIR [--save PATH]``."""

from phoneshelf import cli, llm

if __name__ == "__main__":
    cli.main(offered={name: getattr(llm, name) for name in llm.__all__})
