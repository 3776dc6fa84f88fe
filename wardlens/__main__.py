from wardlens.cli import main

main()
