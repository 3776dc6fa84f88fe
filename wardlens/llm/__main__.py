from wardlens.cli import main
from wardlens.llm import jobs

main(modules=[jobs])
